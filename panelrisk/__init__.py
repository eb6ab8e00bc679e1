"""Credit-risk modelling on panel data with PySpark.

A panel holds a history of dated records per entity, such as a customer's monthly card statements.
The library cleans and profiles panels, aggregates each history into one feature row, trains and tunes
default-prediction models, evaluates them with a weighted ranking metric and blends their predictions.
"""

from panelrisk.schema import STATEMENTS, PanelSpec
from panelrisk.session import build_session

__all__ = ["STATEMENTS", "PanelSpec", "build_session"]

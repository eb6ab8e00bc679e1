"""Ensembling of model predictions into submissions, pseudo-labels and watchlists."""

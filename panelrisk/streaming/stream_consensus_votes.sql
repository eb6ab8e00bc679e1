SELECT customer_id, scored_models, default_count, target FROM {votes}

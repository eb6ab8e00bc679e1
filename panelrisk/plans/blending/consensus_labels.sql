SELECT customer_id, default_count, default_pct, target FROM {votes}

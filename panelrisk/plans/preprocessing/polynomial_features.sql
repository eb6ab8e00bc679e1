WITH chosen AS (
    SELECT *, list_position(['b_1', 'd_39', 'p_2', 'r_1', 's_3'], column_name) AS place FROM {latest_values} WHERE dataset = 'train'
)
SELECT one.customer_id, one.column_name AS left_column, other.column_name AS right_column, one.value * other.value AS product
FROM chosen AS one JOIN chosen AS other ON one.customer_id = other.customer_id AND one.place <= other.place

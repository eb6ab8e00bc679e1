-- The train and the test statements together.
SELECT 'train' AS dataset, * FROM train_statements
UNION ALL
SELECT 'test' AS dataset, * FROM test_statements

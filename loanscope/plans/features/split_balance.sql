WITH sizes AS (
    SELECT count(*) AS n, sum(is_default)::BIGINT AS d, (n + 4) // 5 AS test_n,
           (2 * test_n * d + n - 1) // nullif(2 * n, 0) AS test_d
    FROM {valid_loans}
)
SELECT *, defaults / loans AS default_rate
FROM (
    SELECT 'test' AS split, test_n AS loans, test_d AS defaults FROM sizes
    UNION ALL SELECT 'train', n - test_n, d - test_d FROM sizes
)
WHERE loans > 0

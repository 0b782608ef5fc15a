WITH codes AS (
    SELECT src_row, error_code, count(*) OVER (PARTITION BY error_code) AS tests FROM sample_codes
), pairs AS (
    SELECT a.error_code AS code_a, b.error_code AS code_b, count(*) AS tests_both,
        a.tests AS tests_a, b.tests AS tests_b
    FROM codes a
    JOIN codes b ON a.src_row = b.src_row AND a.error_code < b.error_code
    GROUP BY ALL
)
SELECT *, tests_both / tests_a AS confidence_a_b, tests_both / tests_b AS confidence_b_a,
    tests_both * (SELECT count(error_code_list) FROM samples) / (tests_a * tests_b) AS lift
FROM pairs

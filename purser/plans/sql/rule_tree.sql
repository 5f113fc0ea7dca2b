-- A Gini tree of depth 4 on seven flags. Splits are compared in whole numbers, so ties are exact.
WITH RECURSIVE combinations AS (
    SELECT list_transform(
               [sex = 'female', pclass = 1, pclass = 3, age <= 18, sibsp::BIGINT + parch = 0,
                sibsp::BIGINT + parch >= 4, embarked = 'C'],
               lambda holds: if(holds, 1, 0)
           ) AS flags,
           count(*) AS n, count(*) FILTER (survived = 1) AS p
    FROM passengers_labelled
    WHERE survived IN (0, 1)
    GROUP BY ALL
),
placed AS (
    SELECT 1 AS node_id, NULL::BIGINT AS parent_flag, flags, n, p FROM combinations
    UNION ALL
    SELECT 2 * node_id + flags[flag_no], flag_no, flags, n, p
    FROM (
        SELECT *,
               sum(n * flags[flag_no]) OVER side AS n_yes,
               sum(p * flags[flag_no]) OVER side AS p_yes,
               sum(n * (1 - flags[flag_no])) OVER side AS n_no,
               sum(p * (1 - flags[flag_no])) OVER side AS p_no
        FROM (SELECT *, unnest(range(1, 8)) AS flag_no FROM placed WHERE node_id < 16)
        WINDOW side AS (PARTITION BY node_id, flag_no)
    )
    WHERE p_yes * n_no <> p_no * n_yes
    QUALIFY rank() OVER (
        PARTITION BY node_id
        ORDER BY (p_yes * p_yes * n_no + p_no * p_no * n_yes) * 1_000_000_000_000_000_000
                     // (n_yes * n_no) DESC,
                 flag_no
    ) = 1
),
nodes AS (
    SELECT node_id, parent_flag, sum(n)::BIGINT AS n_rows, sum(p)::BIGINT AS n_positive
    FROM placed
    GROUP BY ALL
)
SELECT node.node_id,
       (['female', 'first_class', 'third_class', 'child', 'singleton', 'large_fam', 'port_c'])
           [below.parent_flag] AS split_flag,
       node.n_rows, node.n_positive, node.n_positive / node.n_rows AS probability
FROM nodes AS node
LEFT JOIN nodes AS below ON below.node_id = 2 * node.node_id

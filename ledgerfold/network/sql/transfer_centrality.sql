-- PageRank after twenty iterations. An edge of share 0 from each account to itself keeps it in every iteration.
WITH RECURSIVE edges AS (
    SELECT src, dst, amount / sum(amount) OVER (PARTITION BY src) AS share FROM $transfers WHERE amount > 0
), moves AS (
    SELECT *, 0 AS spreads FROM edges
    UNION ALL
    SELECT account_id, account_id, 0, (account_id NOT IN (SELECT src FROM edges))::INT FROM bank_account
), scores(iteration, account_id, score) AS (
    SELECT 0, account_id, 1 / count(*) OVER () FROM bank_account
    UNION ALL
    SELECT iteration + 1, dst,
           (0.15 + 0.85 * sum(sum(score * spreads)) OVER ()) / count(*) OVER () + 0.85 * sum(score * share)
    FROM scores JOIN moves ON src = account_id
    WHERE iteration < 20
    GROUP BY iteration, dst
)
SELECT account_id, score FROM scores WHERE iteration = 20

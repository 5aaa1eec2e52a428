-- The fewest transfers from an account with a defaulted loan to each account, found level by level.
WITH RECURSIVE reached(account_id, hops, source_account_id) USING KEY (account_id) AS (
    SELECT account_id, 0, account_id
    FROM bank_account SEMI JOIN (SELECT * FROM bank_loan WHERE status IN ('B', 'D')) USING (account_id)
    UNION ALL
    SELECT dst, min(hops) + 1, min(source_account_id)
    FROM reached JOIN $transfers ON src = account_id
    WHERE dst NOT IN (SELECT account_id FROM recurring.reached)
    GROUP BY dst
)
SELECT account_id, hops, source_account_id FROM bank_account LEFT JOIN reached USING (account_id)

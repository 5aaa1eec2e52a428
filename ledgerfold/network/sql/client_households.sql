-- Each client's household: all the clients reached through shared accounts.
WITH RECURSIVE known AS (
    SELECT * FROM $holders SEMI JOIN bank_client USING (client_id)
), connected(client_id, other) AS (
    SELECT client_id, client_id FROM bank_client
    UNION
    SELECT c.client_id, b.client_id
    FROM connected c JOIN known a ON a.client_id = c.other JOIN known b ON b.account_id = a.account_id
)
SELECT client_id, min(other) AS household_id, count(*) AS household_size FROM connected GROUP BY client_id

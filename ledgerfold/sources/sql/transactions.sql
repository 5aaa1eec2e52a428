-- All transactions, with their booking day parsed and their posting time as a zoneless UTC timestamp.
SELECT * REPLACE (make_timestamp(epoch_us(posted_at)) AS posted_at),
       CASE WHEN date SIMILAR TO '[0-9]{6}' THEN try_strptime('20' || date, '%Y%m%d')::DATE END AS trans_date
FROM bank_trans

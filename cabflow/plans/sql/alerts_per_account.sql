-- Alerts (one per transaction) per account.
SELECT account_id, count(*) AS alerts FROM account_transactions GROUP BY account_id

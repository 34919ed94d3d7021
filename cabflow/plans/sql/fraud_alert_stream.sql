-- One alert per transaction, carrying its account id.
SELECT account_id AS id FROM account_transactions

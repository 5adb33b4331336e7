SELECT *, 'null_transaction_id' AS reason FROM payments WHERE transaction_id IS NULL

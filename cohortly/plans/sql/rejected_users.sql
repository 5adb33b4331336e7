SELECT *, 'null_user' AS reason FROM app_users WHERE user_id IS NULL

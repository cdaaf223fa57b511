-- The account whose username is exactly 'Vax00002_0'.
SELECT id, username, email, role, created_at FROM accounts WHERE username = 'Vax00002_0'

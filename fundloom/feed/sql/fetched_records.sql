-- The records of the deciding attempts.
SELECT * FROM reply_records SEMI JOIN deciding_replies USING (scheme_code, run_date, attempt)

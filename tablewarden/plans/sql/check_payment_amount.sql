-- check_payment_amount: DuckDB statement over the tables registered as views.
WITH p AS (SELECT payment_id, credit_card, CASE WHEN regexp_matches(trim(transaction_date, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND NOT starts_with(trim(transaction_date, ' '), '0000') THEN TRY_CAST(trim(transaction_date, ' ') AS DATE) END AS transaction_date, CASE WHEN regexp_matches(trim(amount, ' '), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(10,2)) END AS amount, CASE WHEN lower(trim(pending, ' ')) = 'true' THEN true WHEN lower(trim(pending, ' ')) = 'false' THEN false WHEN regexp_matches(trim(pending, ' '), '^[+-]?0+$') THEN false WHEN regexp_matches(trim(pending, ' '), '^[+-]?[0-9]+$') THEN true END AS pending, CASE WHEN lower(trim(failed, ' ')) = 'true' THEN true WHEN lower(trim(failed, ' ')) = 'false' THEN false WHEN regexp_matches(trim(failed, ' '), '^[+-]?0+$') THEN false WHEN regexp_matches(trim(failed, ' '), '^[+-]?[0-9]+$') THEN true END AS failed, CASE WHEN lower(trim(completed, ' ')) = 'true' THEN true WHEN lower(trim(completed, ' ')) = 'false' THEN false WHEN regexp_matches(trim(completed, ' '), '^[+-]?0+$') THEN false WHEN regexp_matches(trim(completed, ' '), '^[+-]?[0-9]+$') THEN true END AS completed, CASE WHEN lower(trim(cash, ' ')) = 'true' THEN true WHEN lower(trim(cash, ' ')) = 'false' THEN false WHEN regexp_matches(trim(cash, ' '), '^[+-]?0+$') THEN false WHEN regexp_matches(trim(cash, ' '), '^[+-]?[0-9]+$') THEN true END AS cash, CASE WHEN lower(trim(insurance, ' ')) = 'true' THEN true WHEN lower(trim(insurance, ' ')) = 'false' THEN false WHEN regexp_matches(trim(insurance, ' '), '^[+-]?0+$') THEN false WHEN regexp_matches(trim(insurance, ' '), '^[+-]?[0-9]+$') THEN true END AS insurance, transaction_date AS raw_transaction_date, amount AS raw_amount, pending AS raw_pending, failed AS raw_failed, completed AS raw_completed, cash AS raw_cash, insurance AS raw_insurance FROM payment_methods)
SELECT payment_id, amount FROM p WHERE amount IS NOT NULL AND NOT (amount > 0)

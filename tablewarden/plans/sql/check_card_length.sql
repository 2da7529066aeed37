-- check_card_length: DuckDB statement over the tables registered as views.
SELECT payment_id, length(rtrim(credit_card, ' '))::INTEGER AS card_length FROM payment_methods
WHERE credit_card IS NOT NULL AND length(rtrim(credit_card, ' ')) <> 16

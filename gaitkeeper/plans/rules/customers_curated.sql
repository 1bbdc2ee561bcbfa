-- Consenting customers who have at least one trusted phone reading, without repeats.
SELECT DISTINCT *
FROM customer_trusted AS record
WHERE record.email IN (SELECT DISTINCT reading.user FROM accelerometer_trusted AS reading)

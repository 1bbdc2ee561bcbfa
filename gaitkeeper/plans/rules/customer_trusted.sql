-- Customers who have consented to research. Each record is judged alone.
SELECT *
FROM customer_landing
WHERE sharewithresearchasofdate IS NOT NULL

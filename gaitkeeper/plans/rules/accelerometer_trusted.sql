-- Phone readings taken at or after consent, once for every record that admits them.
SELECT reading.*
FROM accelerometer_landing AS reading
JOIN customer_trusted AS record
    ON record.email = reading.user AND record.sharewithresearchasofdate <= reading.timestamp

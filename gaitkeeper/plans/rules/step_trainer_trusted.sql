-- Device readings, once for every curated record with their serial. No consent time applies.
SELECT reading.*
FROM step_trainer_landing AS reading
JOIN customers_curated AS record ON record.serialnumber = reading.serialnumber

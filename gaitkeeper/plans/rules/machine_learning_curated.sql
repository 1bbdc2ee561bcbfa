-- Each device reading with every phone reading of its millisecond. It names nobody.
SELECT device.*, phone.x, phone.y, phone.z
FROM step_trainer_trusted AS device
JOIN accelerometer_trusted AS phone ON phone.timestamp = device.sensorreadingtime

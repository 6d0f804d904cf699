SELECT * FROM batch_reliability

SELECT * EXCLUDE (cells) FROM executor_samples

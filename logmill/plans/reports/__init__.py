"""The six standard reports over Spark event logs."""

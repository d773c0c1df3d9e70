SELECT DISTINCT app_id FROM spark_properties WHERE property = 'spark.yarn.tags' AND contains(value, 'KYUUBI')

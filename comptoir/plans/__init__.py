"""Jobs: functions of ``(spark, data_dir)`` that read the landed tables,
compose the operators and return a DataFrame.  Layer jobs (bronze, silver,
gold, publish) also write their tables."""

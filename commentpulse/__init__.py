"""commentpulse: comment analytics on Spark, for tables and streams.

Top articles, two-hour slot histograms and top user ratings over tumbling
event-time windows, with the decoder, author index, sinks, audits and jobs
around them. See ``plans`` for the results, ``streaming`` for their
streaming forms and ``operators`` for the DataFrame building blocks.
"""

"""DataFrame-to-DataFrame steps of the producer and the consumer.

Every operator takes and returns DataFrames and works the same on a batch
table and on a stream, unless its docstring says otherwise.
"""

"""DataFrame operators: decoding, quality, star schema, gold, anomalies, export payloads.

Every operator is a ``DataFrame -> DataFrame`` function that accepts a
batch or a streaming DataFrame, unless its docstring says otherwise.
"""

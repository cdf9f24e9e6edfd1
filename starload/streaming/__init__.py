"""The load and its reports as Structured Streaming queries.

No record may be lost for being late, so nothing here uses a watermark. What has to be remembered
without limit lives in tables, partitioned so that a micro-batch reads only what lies near it, and
every write can be repeated. A restart from the checkpoint thus neither loses nor doubles a row.

Every function takes a streaming DataFrame or a folder, and a warehouse. With ``every``, an interval such as
"1 minute", it returns the running query. Without, it works off what is available and returns
once the query has stopped.
"""

"""eventflow: purchase-event ingestion and routing on Spark DataFrames.

The library decodes JSON purchase messages and landed files into typed
events, sets bad records aside in dead-letter tables, filters events by
campaign rules, fans them out to analytics tables, stores them as keyed
wide-column cells and archives raw messages as sharded JSONL files, in
batch and with Structured Streaming.

Layout:

* ``functions``  column expressions (strict JSON decoding, time and key helpers)
* ``sources``    readers for the message feed, landed files and settings
* ``operators``  DataFrame -> DataFrame transforms (decode, filter, route, cells, archive)
* ``sinks``      table appends, retry-safe replaces, the cell log and the JSONL archive writer
* ``streaming``  the streaming jobs built from the operators and sinks
* ``plans``      ready-made queries over a folder of input tables
"""

__version__ = "0.1.0"

"""Writers: sorted text, routed (partitioned) text, XML, binary records
and sorted Parquet.

Every writer takes a save mode: ``'error'`` (the default) refuses to write
when the output folder exists, ``'overwrite'`` replaces it.
"""

from linework.sinks.ordered import read_between, write_ordered
from linework.sinks.xml import read_xml, write_xml
from linework.sinks.binary import write_binary_records

__all__ = [
    "read_between",
    "read_xml",
    "write_binary_records",
    "write_ordered",
    "write_xml",
]

"""callweave: rebuild one packet capture per VoIP call with Spark.

Calls come from call detail records (``cdr``, ``cdr_next``, ``cdr_tar_part``);
their signalling (SIP) and media (RTP) come from per-minute capture archives,
presented as member tables (``sip_chunks``, ``rtp_chunks``) or as already
extracted loose SIP captures (``loose_sip``).  Every job is a DataFrame plan:
selection, joins and aggregation run in Catalyst; only byte parsing and file
writing run as Arrow-batched Python inside tasks.
"""

from callweave.sources.tables import CallTables, load_tables
from callweave.config import RunWindow, DEFAULT_WINDOW, SPAN_WINDOW

__all__ = ["CallTables", "load_tables", "RunWindow", "DEFAULT_WINDOW", "SPAN_WINDOW"]

"""slotlog: Spark jobs that turn volunteer-computing client logs into typed event tables and reports.

Each client writes a text log per session and rotates old logs into an archive. The jobs here read
those lines (as the tables ``log_lines``, ``log_files``, ``live_lines`` and ``ip_responses``), repair
their dates, split them into tokens and report credits, network traffic, processing and idle time,
hardware, server connections and the current progress of every compute slot.

Every operator is a DataFrame-to-DataFrame function built from Spark's own expressions, so the
optimizer sees whole plans and the work is partitioned by client, file and time.
"""

__version__ = "0.1.0"

"""Named jobs over the order-service tables.

Each job takes a session and the folder holding the stored tables, reads
what it needs and returns a DataFrame; jobs that change tables also write
the new tables below the session's checkpoint folder.
"""

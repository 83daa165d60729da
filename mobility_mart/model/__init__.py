"""The star schema: typed tables, the calendar, and the joins between facts and dimensions."""

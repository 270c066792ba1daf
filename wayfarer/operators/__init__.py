"""DataFrame -> DataFrame operators over trips, upload lines, topic records and status events."""

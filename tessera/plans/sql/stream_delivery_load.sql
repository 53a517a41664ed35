-- After the whole log has streamed in, the stored order table equals the batch order table.
SELECT * FROM @delivery_ingest@

-- The request table under another name, for a definition that is to be computed on its own.
FROM request_events

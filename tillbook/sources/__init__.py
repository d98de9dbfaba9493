"""Sources and sinks: table schemas, topics, the durable store, scratch space and reports."""

"""Writers: CSV folders, topics (Kafka or archive), console and HTTP."""

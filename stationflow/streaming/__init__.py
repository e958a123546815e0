"""Structured Streaming jobs: subject ingest, fan-out, windows, upserts, polling.

Every query takes a streaming DataFrame of broker records (a live Kafka
topic or a recorded one) and a checkpoint folder; a restarted query resumes
after its last committed micro-batch.
"""

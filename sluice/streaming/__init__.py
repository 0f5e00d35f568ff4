"""Structured Streaming forms of the operators: text streams (:mod:`.text`),
sensor streams and topic ingest (:mod:`.sensors`), interval join with late
outputs (:mod:`.joins`), watermarked window counts (:mod:`.windows`), per-key
user logic, timers and sinks (:mod:`.process`), and the idempotent per-batch
tables they share (:mod:`.batches`)."""

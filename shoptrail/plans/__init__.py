"""End-to-end load pipelines. Each is idempotent and safe to restart after an interruption."""

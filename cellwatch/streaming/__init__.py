"""Structured Streaming: named tables and the layered telemetry flow."""

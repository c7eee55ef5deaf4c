"""Input readers and output writers, all using explicit schemas."""

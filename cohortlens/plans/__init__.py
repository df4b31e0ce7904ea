"""Named reports, model presets and runnable jobs for student outcome records."""

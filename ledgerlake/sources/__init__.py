"""CDC sources: message feeds, their JSON envelopes, and exported bronze logs."""

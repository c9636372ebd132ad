"""Flow health monitoring based on the run log and flow definitions.

Events can be missing, duplicated or out of order, so these jobs deduplicate them and never
assume that a start event has a matching end event.
"""

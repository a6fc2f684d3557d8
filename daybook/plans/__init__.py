"""Jobs that write to a store. Each can be safely interrupted and rerun."""

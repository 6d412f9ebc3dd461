"""Jobs that write to tables: loads, repairs, merges and report refreshes."""

SELECT partner, block_time, delta FROM ${signed_flows} JOIN registry ON address = lookup_address

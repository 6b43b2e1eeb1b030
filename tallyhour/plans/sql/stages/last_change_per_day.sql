SELECT effective_date AS block_date, effective_time AS block_time, rate_per_second_ray FROM ${stream_rate_history}

SELECT * FROM traces WHERE block_time >= '2024-09-01'

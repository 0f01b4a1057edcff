SELECT * FROM campaigns_raw

SELECT * FROM win_mem WHERE time > TIMESTAMP '2024-01-02'

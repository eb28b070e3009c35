SELECT * FROM @fact

SELECT * FROM radon_readings

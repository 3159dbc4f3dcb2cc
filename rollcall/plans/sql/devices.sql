SELECT * FROM push_device

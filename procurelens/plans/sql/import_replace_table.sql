SELECT * FROM vendor_master

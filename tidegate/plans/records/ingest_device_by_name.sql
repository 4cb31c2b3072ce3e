SELECT deviceId, name FROM named_records

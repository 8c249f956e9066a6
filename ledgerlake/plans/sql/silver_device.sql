SELECT device_fingerprint, id, device_model, os_version, is_trusted, is_deleted FROM latest_device

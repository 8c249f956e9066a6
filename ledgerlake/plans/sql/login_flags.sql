SELECT * EXCLUDE (device_model, seen_in) FROM flagged_sign_ins

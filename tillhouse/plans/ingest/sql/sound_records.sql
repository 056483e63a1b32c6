-- Those of the cleaned `records` whose delivery has no fault.
FROM records WHERE delivered_at IN (SELECT delivered_at FROM ({{batch_faults}}) WHERE accepted)

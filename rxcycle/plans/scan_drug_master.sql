-- The drug master.
SELECT densan_code, drugname, YJcode FROM drug_master

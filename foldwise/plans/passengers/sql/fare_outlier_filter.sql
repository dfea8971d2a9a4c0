SELECT passenger_id, survived, sex, age, pclass, fare, sib_sp, parch FROM (${typed_ingest}) WHERE fare < 500

-- Records of topic 'lines' with the value as UTF-8 text (null when invalid).
SELECT topic, partition, "offset", TRY(decode(value)) AS value FROM topic_records WHERE topic = 'lines'

SELECT partition, "offset", key, outcome AS reason FROM ({message_outcomes}) WHERE outcome <> 'valid'
